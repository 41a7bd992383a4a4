-- The enclosing statement's `dated` rows, with the month, week and day slice of `createddate`.
WITH named AS (
    SELECT
        *,
        date_trunc('month', createddate)::DATE AS month_start,
        date_trunc('week', createddate)::DATE AS monday,
        'contracts_' || strftime(createddate, '%Y-%m') AS month_name,
        month_name || '-part' || (monday - date_trunc('week', month_start)::DATE) // 7 AS week_name
    FROM dated
    WHERE createddate IS NOT NULL
)
SELECT
    * EXCLUDE (month_start, monday, month_name, week_name),
    {
        slice_name: month_name, grain: 'month',
        first_date: month_start, last_date: last_day(createddate)
    } AS month_slice,
    {
        slice_name: week_name, grain: 'week',
        first_date: greatest(monday, month_start),
        last_date: least(monday + 6, last_day(createddate))
    } AS week_slice,
    {
        slice_name: week_name || strftime(createddate, '-day%d'), grain: 'day',
        first_date: createddate, last_date: createddate
    } AS day_slice
FROM named
