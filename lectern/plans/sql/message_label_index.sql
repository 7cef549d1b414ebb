SELECT label, CAST(row_number() OVER (ORDER BY rows DESC, label) - 1 AS DOUBLE) AS label_index, rows
FROM (SELECT lower(trim(label)) AS label, count(*) AS rows
      FROM messages WHERE message IS NOT NULL AND label IS NOT NULL AND split = 'train'
      GROUP BY 1)
