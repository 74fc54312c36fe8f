-- Text forms of every numeric value: shortest decimal and four decimals.
SELECT DISTINCT id AS value_id,
       CASE WHEN contains(CAST(value_numeric AS VARCHAR), '.')
            THEN regexp_replace(regexp_replace(CAST(value_numeric AS VARCHAR), '0+$', ''), '\.$', '')
            ELSE CAST(value_numeric AS VARCHAR) END AS result_text,
       CAST(CAST(round(value_numeric, 4) AS DECIMAL(38, 4)) AS VARCHAR) AS formatted_4
FROM cor_parameter_value WHERE value_numeric IS NOT NULL
