-- One name per section and code of the dictionary.
-- uses: base
SELECT parent_code, dic_code, name
FROM base
WHERE kind = 'base_dic'
QUALIFY row_number() OVER (PARTITION BY parent_code, dic_code ORDER BY id) = 1
