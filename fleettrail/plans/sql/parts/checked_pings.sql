-- Every raw ping with its service date, time and first failed rule.
SELECT *
FROM (SELECT * REPLACE (if(isnan(gps_longitude), NULL, gps_longitude) AS gps_longitude,
                        if(isnan(gps_latitude), NULL, gps_latitude) AS gps_latitude,
                        if(isnan(gps_satellites), NULL, gps_satellites) AS gps_satellites,
                        if(isnan(gps_hdop), NULL, gps_hdop) AS gps_hdop)
      FROM raw_pings), {{verdict}}
