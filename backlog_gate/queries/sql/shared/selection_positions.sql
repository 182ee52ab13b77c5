-- uses: selections
SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY row_no) AS place FROM selections
