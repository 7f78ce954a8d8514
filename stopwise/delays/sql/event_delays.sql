SELECT *, isodow(operating_day)::INT AS dow,
       date_diff('second', arr_time, arr_actual) AS arr_delay_sec,
       date_diff('second', dep_time, dep_actual) AS dep_delay_sec
FROM stop_events
