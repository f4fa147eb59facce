SELECT 'self_alias' AS issue, old_name AS name FROM team_aliases WHERE old_name = new_name
UNION
SELECT 'chained_alias', old_name
FROM team_aliases
WHERE old_name <> new_name AND new_name IN (SELECT old_name FROM team_aliases)
UNION
SELECT 'target_unlisted', old_name
FROM team_aliases
WHERE new_name NOT IN (SELECT team FROM conference_members)
UNION
SELECT 'outdated_member', old_name
FROM team_aliases
WHERE old_name <> new_name AND old_name IN (SELECT team FROM conference_members)
UNION
SELECT 'both_rosters', team
FROM conference_members
GROUP BY team
HAVING count(DISTINCT conference) > 1
UNION
SELECT 'repeated_member', team FROM conference_members GROUP BY team, conference HAVING count(*) > 1
UNION
SELECT 'odd_spacing', name
FROM (
    SELECT unnest([old_name, new_name]) AS name FROM team_aliases
    UNION
    SELECT team FROM conference_members
)
WHERE regexp_matches(name, '^ | $|  ')
