SELECT message_id, sensor_code, sensor_id, outcome,
       CASE outcome WHEN 'malformed' THEN 'malformed'
                    WHEN 'rejected' THEN IF(upper(rtrim(sensor_code, ' '))
                                                IN (SELECT upper(rtrim(sensor_code, ' ')) FROM sensor),
                                            'inactive_sensor', 'unknown_sensor') END AS reason
FROM ${checked_deliveries}
