SELECT min(alert_type_id) FROM alert_type WHERE upper(rtrim(type_name, ' ')) = 'ANOMALY_DETECTED'
