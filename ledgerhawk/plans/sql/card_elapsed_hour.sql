-- fractional hour of day of each card record
SELECT Time, Class, CASE WHEN fmod(Time / 3600.0, 24) < 0 THEN fmod(Time / 3600.0, 24) + 24 ELSE fmod(Time / 3600.0, 24) END AS Time_hour FROM card_records
