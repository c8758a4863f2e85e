"""Reference SQL fragments shared by the selection-based jobs' checks."""

# Distinct (request, item) pairs named by each repricing request's selection.
SELECTION_TOKENS_SQL = """
  SELECT DISTINCT request_id, session_id, TRY_CAST(TRIM(tok) AS BIGINT) AS item
  FROM (SELECT request_id, session_id,
               UNNEST(CASE WHEN item_list LIKE '{%'
                           THEN CASE WHEN json_valid(item_list)
                                     THEN json_extract_string(item_list, '$.expids[*].EXP_ID') END
                           ELSE string_split(item_list, '-') END) AS tok
        FROM adjustment_requests)
  WHERE regexp_full_match(TRIM(tok), '[+-]?[0-9]+') AND TRY_CAST(TRIM(tok) AS BIGINT) IS NOT NULL
"""
