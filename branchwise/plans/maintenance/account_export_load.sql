WITH fields AS (
    SELECT line_id, raw_line, len(f) AS field_count,
           nullif(trim(f[1], ' '), '') AS campaign, nullif(trim(f[2], ' '), '') AS id,
           nullif(trim(f[3], ' '), '') AS sponsor_id, nullif(trim(f[4], ' '), '') AS account_key,
           nullif(f[5], '') AS account_name, nullif(f[6], '') AS badge_title,
           nullif(f[7], '') AS status, nullif(trim(f[8], ' '), '') AS qv
    FROM (SELECT *, string_split(raw_line, '|') AS f FROM account_exports)
), checked AS (
    SELECT *,
           CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
                WHEN field_count <> 8 THEN 'field_count'
                WHEN starts_with(raw_line, 'campaign|') THEN 'header'
                WHEN NOT regexp_full_match(campaign, '[0-9]{1,18}')
                  OR NOT regexp_full_match(id, '[0-9]{1,18}')
                  OR NOT regexp_full_match(sponsor_id, '[0-9]{1,18}')
                  OR NOT regexp_full_match(account_key, '[0-9]{1,18}')
                  OR NOT regexp_full_match(qv, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'bad_number'
                WHEN campaign IS NULL OR id IS NULL THEN 'missing_key'
                WHEN try_cast(campaign AS BIGINT) NOT IN (SELECT campaign FROM campaigns)
                    THEN 'unknown_campaign' END AS fault
    FROM fields
), loaded AS (
    SELECT line_id, try_cast(campaign AS BIGINT) AS campaign, try_cast(id AS BIGINT) AS id,
           try_cast(sponsor_id AS BIGINT) AS sponsor_id,
           try_cast(account_key AS BIGINT) AS account_key, account_name, badge_title, status,
           try_cast(qv AS DECIMAL(18, 2)) AS qv
    FROM checked
    WHERE fault IS NULL
    QUALIFY line_id = max(line_id) OVER (
        PARTITION BY try_cast(checked.campaign AS BIGINT), try_cast(checked.id AS BIGINT)
    )
)
SELECT c.line_id,
       coalesce(c.fault, if(l.line_id IS NULL, 'superseded', 'loaded')) AS outcome,
       l.* EXCLUDE (line_id)
FROM checked c
LEFT JOIN loaded l ON l.line_id = c.line_id
