SELECT entry_id,
    nullif(dn, '') AS dn,
    nullif(attrs.mail[1], '') AS mail,
    nullif(attrs.cn[1], '') AS cn,
    nullif(attrs.display_name[1], '') AS display_name,
    nullif(attrs.given_name[1], '') AS given_name,
    nullif(attrs.sn[1], '') AS sn,
    nullif(attrs.uid[1], '') AS uid,
    nullif(attrs.employee_number[1], '') AS employee_number,
    nullif(attrs.company_id[1], '') AS company_id,
    coalesce(
        [id FOR id IN attrs.work_id IF id != '' AND id IS DISTINCT FROM attrs.main_work_id[1]][1],
        nullif(attrs.work_id[1], '')
    ) AS work_id,
    nullif(attrs.main_work_id[1], '') AS main_work_id,
    nullif(attrs.is_active[1], '') AS is_active,
    nullif(attrs.employment_status[1], '') AS employment_status,
    nullif(attrs.preferred_language[1], '') AS preferred_language,
    CASE WHEN len([name FOR name IN attrs.member_of IF name != '']) > 0
        THEN list_aggregate(attrs.member_of, 'string_agg', '|') END AS member_of
FROM directory_entries
