SELECT DISTINCT list_name, pd_id
FROM (SELECT list_name, @uint32(entry) AS pd_id
      FROM (SELECT list_name, @stripped(line) AS entry FROM id_list_lines)
      WHERE entry <> '' AND entry NOT LIKE '#%')
QUALIFY count(*) OVER (PARTITION BY list_name) = count(pd_id) OVER (PARTITION BY list_name)
