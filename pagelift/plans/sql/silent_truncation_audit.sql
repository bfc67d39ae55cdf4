SELECT run_id, page_no AS stop_page, take, list_length::INT AS list_length, elements_beyond,
       if(shape = 'none', 'unknown_shape', 'later_records') AS reason
FROM (SELECT *, (sum(if(is_reached, 0, list_length)) OVER (PARTITION BY run_id))::BIGINT AS elements_beyond FROM placed_pages)
WHERE is_reached AND NOT is_full AND NOT failed AND (shape = 'none' OR elements_beyond > 0)
