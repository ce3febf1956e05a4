CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
     THEN try_cast(regexp_replace($1, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END
