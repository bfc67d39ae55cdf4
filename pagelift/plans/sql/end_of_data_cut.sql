SELECT run_id,
       count(*) FILTER (is_reached AND is_full) AS stop_page,
       coalesce(max(if(failed, 'failed', 'short')) FILTER (is_reached AND NOT is_full), 'missing') AS ending,
       sum(if(is_reached, list_length, 0))::BIGINT AS elements_kept,
       count(*) FILTER (NOT is_reached) AS pages_ignored,
       count(*) FILTER (NOT is_reached AND failed) AS failures_ignored
FROM placed_pages
GROUP BY run_id
