WITH r AS (SELECT * FROM -- include column_roles --)
, ranked AS (SELECT "column", role, row_number() OVER (PARTITION BY role ORDER BY position) AS nth FROM r)
, slots AS (SELECT * FROM (VALUES ('m1', 'measure', 1), ('m2', 'measure', 2), ('c1', 'category', 1),
                                  ('c2', 'category', 2), ('t', 'time', 1)) v(slot, role, nth))
SELECT s.slot, k."column" FROM slots s LEFT JOIN ranked k ON k.role = s.role AND k.nth = s.nth
