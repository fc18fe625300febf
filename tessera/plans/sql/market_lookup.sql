SELECT DISTINCT market, submarket, cell FROM cell_directory
WHERE vendor = 'A' AND as_of >= DATE '2026-02-01'
  AND submarket IS NOT NULL AND cell IS NOT NULL
  AND submarket NOT IN ('*', '*COMMERCIAL', '-') AND NOT submarket LIKE '%-PART' AND cell <> '*'
