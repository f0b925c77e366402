-- The service date that `opd_date` of the enclosing query names.
SELECT CASE WHEN regexp_full_match(opd_date, '[0-9]{2}[A-Za-z]{3}[0-9]{4}(:[0-9]{2}){3}') AND opd_date[6:9] <> '0000'
            THEN try_strptime(opd_date[1:9], '%d%b%Y')::DATE END AS service_date
