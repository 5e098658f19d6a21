-- Per landed file: header match, data and blank lines, lines whose cell
-- count (commas outside double-quoted sections, plus one) differs from the
-- layout, and data lines repeating an earlier one.
WITH lines AS (
    SELECT file_path, line_no, line,
           regexp_extract(file_path, '(^|/)landing/([^/]+)/', 2) AS source,
           regexp_replace(line, '\r$', '') AS body
    FROM landing_lines
), tagged AS (
    SELECT *,
           line_no > 1 AND body <> '' AS is_data,
           length(regexp_replace(body, '"([^"]|"")*"', '', 'g'))
             - length(replace(regexp_replace(body, '"([^"]|"")*"', '', 'g'), ',', '')) + 1 AS cells,
           CASE source WHEN 'accounts' THEN 8 WHEN 'clients' THEN 21 WHEN 'transactions' THEN 17 END AS width,
           CASE source
               WHEN 'accounts' THEN 'account_id,district_id,frequency,parseddate,year,month,day,date'
               WHEN 'clients' THEN 'client_id,acc_id,sex,fulldate,day,month,year,age,social,first,middle,last,phone,email,address_1,address_2,city,state,zipcode,district_id,date'
               WHEN 'transactions' THEN 'column_a,trans_id,account_id,type,operation,amount,balance,k_symbol,bank,account,year,month,day,fulldate,fulltime,fulldatewithtime,date'
           END AS header
    FROM lines
), repeats AS (
    SELECT file_path, sum(n - 1) AS repeated
    FROM (SELECT file_path, line, count(*) AS n FROM tagged WHERE is_data GROUP BY ALL)
    GROUP BY file_path
)
SELECT t.file_path, any_value(source) AS source,
       coalesce(bool_or(line_no = 1 AND regexp_replace(body, '^\x{FEFF}', '') = header), false) AS header_matches,
       CAST(count(*) FILTER (WHERE is_data) AS BIGINT) AS data_lines,
       CAST(count(*) FILTER (WHERE line_no > 1 AND NOT is_data) AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE is_data AND cells <> width) AS BIGINT) AS bad_cell_count,
       CAST(coalesce(any_value(r.repeated), 0) AS BIGINT) AS repeated_lines
FROM tagged t LEFT JOIN repeats r ON t.file_path = r.file_path
GROUP BY t.file_path
