-- uses: kdigo_stages
WITH staged_days AS (
    SELECT stay_id, floor(epoch(charttime - intime) / 86400) AS day_no, max(stage) AS stage
    FROM kdigo_stages JOIN silver_stays USING (stay_id) GROUP BY ALL
)
SELECT today.stage AS from_stage, tomorrow.stage AS to_stage, count(*) AS transitions,
       count(DISTINCT today.stay_id) AS stays, count(*) / sum(count(*)) OVER (PARTITION BY today.stage) AS share
FROM staged_days today JOIN staged_days tomorrow ON tomorrow.stay_id = today.stay_id AND tomorrow.day_no = today.day_no + 1
GROUP BY today.stage, tomorrow.stage
