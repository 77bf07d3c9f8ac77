SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY round(metres * 1000), other_id)::INT
    AS neighbour_rank,
       other_id AS neighbour_id, metres / 1000 AS distance_km
FROM ${sensor_distances} WHERE same_type AND both_active
QUALIFY neighbour_rank <= 3
