-- Staged weather with province and region; unmapped stations drop out.
SELECT p.province_name, p.ccaa, s.* EXCLUDE (station_id)
FROM staged_climate s JOIN province_map p ON s.station_id = p.station_id
