WITH l AS (
  SELECT DISTINCT vendor, market, submarket, cell FROM cell_directory
  WHERE vendor IN ('A', 'B') AND as_of >= DATE '2026-02-01'
    AND submarket IS NOT NULL AND cell IS NOT NULL
    AND submarket NOT IN ('*', '*COMMERCIAL', '-') AND NOT submarket LIKE '%-PART' AND cell <> '*'
)
SELECT vendor, cell, count(*) AS placements, list_sort(list_distinct(list(submarket))) AS submarkets
FROM l GROUP BY vendor, cell HAVING count(*) >= 2
