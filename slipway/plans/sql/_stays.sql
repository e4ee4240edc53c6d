stays AS (
    SELECT booking_id, slip_code, arrival_date, departure_date FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY synced_at DESC NULLS LAST, departure_date DESC NULLS LAST, arrival_date DESC NULLS LAST, slip_code DESC NULLS LAST) AS version
        FROM slip_stays)
    WHERE version = 1 AND arrival_date < departure_date)
