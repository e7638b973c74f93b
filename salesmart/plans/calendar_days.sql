-- The days of the date dimension.
SELECT DATE '2015-01-01' + unnest(generate_series(0, DATE '2030-12-30' - DATE '2015-01-01'))::INT AS date_value
