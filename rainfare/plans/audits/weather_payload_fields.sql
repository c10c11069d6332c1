WITH top_level AS (
    SELECT city, collected_at, attempt, member.key AS field_path, member.type, member.value
    FROM good_answers, json_each(payload) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY city, collected_at, attempt, member.key)
),
second_level AS (
    SELECT city, collected_at, attempt, field_path || '.' || child.key, child.type, child.value
    FROM top_level AS parent, json_each(parent.value) AS child
    WHERE parent.type = 'OBJECT'
    QUALIFY child.id = max(child.id) OVER (PARTITION BY city, collected_at, attempt, field_path, child.key)
)
SELECT field_path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(DISTINCT (city, collected_at, attempt)) AS nb_payloads,
       nb_payloads / (SELECT count(*) FROM good_answers) AS payload_share,
       min(collected_at) AS first_seen, max(collected_at) AS last_seen
FROM (FROM top_level UNION ALL FROM second_level)
GROUP BY 1, 2
