-- Every version of each sale, with the change that ended it.
WITH changes AS (
    SELECT row_number() OVER (PARTITION BY transaction_id ORDER BY published_at, change_id) AS step, *
    FROM ${usable_changes}
), versions AS (
    SELECT * FROM changes WHERE record_status <> 'D'
    UNION ALL
    SELECT DISTINCT 0, NULL, NULL, * FROM transfers WHERE transaction_id IS NOT NULL
)
SELECT versions.change_id, versions.published_at AS valid_from, ending.published_at AS valid_to,
    ending.record_status AS ended_by, versions.* EXCLUDE (step, change_id, published_at)
FROM versions
LEFT JOIN changes ending ON ending.transaction_id = versions.transaction_id AND ending.step = versions.step + 1
