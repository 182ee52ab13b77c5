-- uses: export_fields
SELECT file_id, record_no, PRESENT(f[1]) AS internal_id, PRESENT(f[2]) AS issue_key,
    PRESENT(f[3]) AS project, PRESENT(f[4]) AS created_ts, PRESENT(f[5]) AS updated_ts,
    PRESENT(f[6]) AS issue_type, PRESENT(f[7]) AS status, PRESENT(f[8]) AS priority,
    PRESENT(f[9]) AS summary, PRESENT(f[10]) AS description
FROM export_fields
WHERE sound
