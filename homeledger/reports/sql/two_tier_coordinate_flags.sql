SELECT dataset, listing_key, latitude, longitude,
    missing_coord_flag, zero_coord_flag, positive_longitude_flag,
    (latitude NOT BETWEEN 30 AND 42.5 OR longitude NOT BETWEEN -124.5 AND -114) IS TRUE
        AS out_of_state_flag,
    (abs(latitude) > 90 OR abs(longitude) > 180) IS TRUE AS implausible_coord_flag
FROM homes
