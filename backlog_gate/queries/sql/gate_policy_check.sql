WITH objects AS (
    SELECT policy_name, config_json
    FROM gate_policies
    WHERE CASE WHEN json_valid(config_json) THEN json_type(config_json) = 'OBJECT' END
), entries AS (
    SELECT policy_name, key, arg_max(coalesce(value ->> '$', 'null'), id) AS text
    FROM objects, json_each(config_json)
    GROUP BY policy_name, key
), declared AS (
    SELECT policy_name, coalesce(max(text) FILTER (key = 'rule'), 'LOCKED_GATE_V1') AS rule,
        coalesce(max(text) FILTER (key = 'C_min'), '0') AS c,
        coalesce(max(text) FILTER (key = 'S_min'), '0') AS s,
        coalesce(max(text) FILTER (key = 'V_max'), '1') AS v,
        max(text) FILTER (key = 'S_min_quantile') AS s_share,
        max(text) FILTER (key = 'V_max_quantile') AS v_share
    FROM objects LEFT JOIN entries USING (policy_name)
    GROUP BY policy_name
), judged AS (
    SELECT *,
        rule = 'LOCKED_GATE_V1' AND NUMBER(c) + NUMBER(s) + NUMBER(v) IS NOT NULL AS fixed,
        rule = 'LOCKED_GATE_V2' AND NUMBER(s_share) BETWEEN 0 AND 1
            AND NUMBER(v_share) BETWEEN 0 AND 1 AS by_quantile
    FROM gate_policies LEFT JOIN declared USING (policy_name)
)
SELECT policy_name,
    CASE
        WHEN rule IS NULL THEN 'bad_json'
        WHEN rule NOT IN ('LOCKED_GATE_V1', 'LOCKED_GATE_V2') THEN 'unknown_rule'
        WHEN fixed OR by_quantile THEN 'ok'
        ELSE 'bad_threshold'
    END AS status,
    if(status = 'ok', rule, NULL) AS gate_rule,
    if(fixed, NUMBER(c), NULL) AS c_min, if(fixed, NUMBER(s), NULL) AS s_min,
    if(fixed, NUMBER(v), NULL) AS v_max,
    if(by_quantile, NUMBER(s_share), NULL) AS s_min_quantile,
    if(by_quantile, NUMBER(v_share), NULL) AS v_max_quantile
FROM judged
