-- include _stays
SELECT a.slip_code, a.booking_id, b.booking_id AS other_booking_id, greatest(a.arrival_date, b.arrival_date) AS first_night,
    CAST(least(a.departure_date, b.departure_date) - greatest(a.arrival_date, b.arrival_date) AS BIGINT) AS nights
FROM stays a JOIN stays b ON a.slip_code = b.slip_code AND a.booking_id < b.booking_id
    AND a.arrival_date < b.departure_date AND b.arrival_date < a.departure_date
