WITH RECURSIVE uses AS (
    SELECT DISTINCT emp_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM emp_rows WHERE emp_id <> '' AND trim(email, ' ') <> ''
),
linking AS (
    SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY address) <= 20 AND count(*) OVER (PARTITION BY emp_id) <= 20
),
links AS (SELECT DISTINCT a.emp_id AS one, b.emp_id AS other FROM linking a JOIN linking b USING (address)),
reachable(emp_id, member) AS (
    SELECT DISTINCT emp_id, emp_id FROM emp_rows WHERE emp_id <> ''
    UNION SELECT emp_id, other FROM reachable JOIN links ON one = member
)
SELECT emp_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY emp_id
