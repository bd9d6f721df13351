-- uses: silver_aki_baselines
SELECT *, len([value FOR value IN [earliest_value, lowest_value, nearest_value]
               IF value > 0 AND peak_in_stay / value >= 1.5])::INT AS positive_methods
FROM (
    SELECT stay_id, count(*) FILTER (eligible) AS eligible_rows, baseline_creatinine AS earliest_value,
           min(valuenum) FILTER (eligible) AS lowest_value,
           first(valuenum ORDER BY abs(epoch_us(charttime) - epoch_us(intime)), charttime, valuenum)
               FILTER (eligible) AS nearest_value,
           max(valuenum) FILTER (charttime >= intime) AS peak_in_stay
    FROM (SELECT *, charttime <= intime + INTERVAL 24 HOUR AS eligible
          FROM silver_creatinine JOIN flatten_encounters USING (stay_id) JOIN silver_aki_baselines USING (stay_id))
    GROUP BY stay_id, baseline_creatinine
)
