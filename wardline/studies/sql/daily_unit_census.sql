-- uses: in_stay_labels
SELECT care_unit, midnight::DATE AS census_day, count(*) AS stays_present, count(*) FILTER (intime >= midnight) AS admissions,
       sum(epoch(least(outtime, midnight + INTERVAL 1 DAY) - greatest(intime, midnight)) / 3600) AS bed_hours,
       count(*) FILTER (EXISTS (
           FROM in_stay_labels label
           WHERE label.stay_id = present.stay_id AND is_aki AND charttime::DATE = midnight::DATE)) AS aki_stays
FROM (SELECT *, unnest(generate_series(intime::DATE::TIMESTAMP, outtime, INTERVAL 1 DAY)) AS midnight
      FROM flatten_encounters WHERE intime <= outtime) present
GROUP BY care_unit, census_day
