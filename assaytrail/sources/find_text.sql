-- Every value that holds one of four texts, by reading all values.
WITH terms AS (
    SELECT unnest(['odour', 'LOT-0001', '14.1', 'x']) AS term
), slots AS (
    SELECT DISTINCT id, parent_identity, item_index, value_key, unnest([1, 2, 3]) AS slot,
           unnest([lower(value_string), lower(value_text), lower(value_numeric_text)]) AS text
    FROM cor_parameter_value
), met AS (
    SELECT s.*, t.term,
           CASE WHEN text = lower(term) THEN 1 WHEN starts_with(text, lower(term)) THEN 2 ELSE 3 END AS match
    FROM slots s JOIN terms t ON contains(s.text, lower(t.term))
)
SELECT id AS value_id, term, ['equal', 'prefix', 'inside'][match] AS match,
       ['value_string', 'value_text', 'value_numeric_text'][slot] AS slot, parent_identity, item_index, value_key
FROM met QUALIFY row_number() OVER (PARTITION BY id, term ORDER BY match, slot) = 1
