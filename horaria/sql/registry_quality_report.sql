WITH r AS (
  SELECT pos, id, name, trim(name, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS key,
    count(*) FILTER (WHERE name IS NOT NULL) OVER (PARTITION BY trim(name, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))) AS names,
    count(*) FILTER (WHERE id IS NOT NULL AND id <> '') OVER (PARTITION BY id) AS ids
  FROM registry
)
SELECT pos, id, name, 'null_name' AS problem FROM r WHERE name IS NULL
UNION ALL SELECT pos, id, name, 'padded_name' FROM r WHERE name <> key
UNION ALL SELECT pos, id, name, 'duplicate_name' FROM r WHERE name IS NOT NULL AND names > 1
UNION ALL SELECT pos, id, name, 'empty_id' FROM r WHERE id IS NULL OR id = ''
UNION ALL SELECT pos, id, name, 'odd_id' FROM r WHERE id IS NOT NULL AND id <> '' AND NOT regexp_full_match(id, 'c[1-9][0-9]*')
UNION ALL SELECT pos, id, name, 'duplicate_id' FROM r WHERE id IS NOT NULL AND id <> '' AND ids > 1
