WITH typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DATE) END AS d,
    CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS a
  FROM order_drops)
SELECT load_date, count(lag) AS dated_rows, count(*) FILTER (WHERE lag IN (0, 1)) AS on_time,
  count(*) FILTER (WHERE lag > 7) AS late, count(*) FILTER (WHERE lag < 0) AS future, CAST(max(lag) AS INTEGER) AS max_lag
FROM (SELECT load_date, CAST(load_date - d AS INTEGER) AS lag FROM typed) GROUP BY load_date
