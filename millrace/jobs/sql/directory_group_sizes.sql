WITH latest AS (
    SELECT dn, arg_max(attrs.member_of, entry_id) AS member_of
    FROM directory_entries
    WHERE dn != '' AND attrs.member_of IS NOT NULL
    GROUP BY dn
)
SELECT group_dn, count(DISTINCT dn) AS n_members, min(dn) AS first_member
FROM (SELECT dn, unnest(member_of) AS group_dn FROM latest)
WHERE group_dn != ''
GROUP BY group_dn
