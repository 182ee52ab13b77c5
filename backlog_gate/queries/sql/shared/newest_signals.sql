-- uses: signals
SELECT *, min(scored_at) OVER (PARTITION BY issue_key, signal_name) AS first_at
FROM signals
WHERE issue_key IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY issue_key, signal_name ORDER BY scored_at DESC, score DESC
) = 1
