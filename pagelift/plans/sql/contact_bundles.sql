WITH owned AS (
    SELECT c.account_id, c.entity, c.updated_at,
           CASE c.entity WHEN 'contacts' THEN c.record_id WHEN 'tasks' THEN (job.doc ->> 'contactId')
                ELSE (c.doc ->> 'contactId') END AS contact_id
    FROM current_versions c
    LEFT JOIN current_versions job
        ON job.account_id = c.account_id AND job.entity = 'jobs' AND job.record_id = (c.doc ->> 'jobId')
    WHERE c.entity IN ('contacts', 'jobs', 'activities', 'estimates', 'contracts', 'invoices', 'tasks')
)
SELECT account_id, contact_id,
       count(*) FILTER (entity = 'jobs') AS jobs, count(*) FILTER (entity = 'activities') AS activities,
       count(*) FILTER (entity = 'estimates') AS estimates, count(*) FILTER (entity = 'contracts') AS contracts,
       count(*) FILTER (entity = 'invoices') AS invoices, count(*) FILTER (entity = 'tasks') AS tasks,
       max(updated_at) AS last_update
FROM owned
GROUP BY account_id, contact_id
HAVING bool_or(entity = 'contacts')
