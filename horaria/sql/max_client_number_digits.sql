SELECT coalesce(max((CASE WHEN starts_with(id, 'c') THEN TRY_CAST(nullif(regexp_replace(substr(id, 2), '[^0-9]', '', 'g'), '') AS BIGINT) END)), 0) AS n FROM registry
