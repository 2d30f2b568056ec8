-- The reports that name a real day and hour.
SELECT *, call_day + to_hours(call_hour) AS call_time
FROM (
    SELECT *,
           try_strptime(rcp_de, '%Y%m%d') AS call_day,
           try_cast(rcp_tm AS INTEGER) AS call_hour,
           coalesce(incd_emr_cd IN ('C0', 'C1'), false) AS urgent
    FROM police_reports
    WHERE regexp_full_match(rcp_de, '[0-9]{8}') AND regexp_full_match(rcp_tm, '[0-9]{1,2}')
)
WHERE year(call_day) > 0 AND call_hour <= 23
