WITH participants AS (
    SELECT 'train' AS origin, * FROM participants_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM participants_test
), cells AS (
    SELECT id, step, channel, nullif(cell, 'NaN'::DOUBLE) AS x
    FROM (SELECT id, step, COLUMNS(* EXCLUDE (id, step))::DOUBLE FROM sensor_series)
    UNPIVOT INCLUDE NULLS (cell FOR channel IN (COLUMNS(* EXCLUDE (id, step))))
), summaries AS (
    PIVOT cells ON channel IN (accel_x, accel_y, accel_z, motion, tilt, non_wear, light, battery_mv,
        time_of_day, day_of_week, year_quarter, study_day)
    USING count(x)::DOUBLE AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q25, median(x) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    GROUP BY id
), measures AS (
    SELECT COLUMNS(lambda c: c NOT LIKE '%season') FROM participants
)
SELECT measures.* EXCLUDE (sii),
    physical_bmi * age AS bmi_age, internet_hours * age AS internet_hours_age,
    physical_bmi * internet_hours AS bmi_internet_hours,
    bia_fat * bia_bmr AS bfp_bmr, bia_fat * bia_dee AS bfp_dee,
    bia_fat / nullif(bia_bmi, 0) AS bfp_bmi, bia_ffmi / nullif(bia_fat, 0) AS ffmi_bfp,
    bia_fmi / nullif(bia_fat, 0) AS fmi_bfp, bia_lst / nullif(bia_tbw, 0) AS lst_tbw,
    bia_bmr / nullif(physical_weight, 0) AS bmr_weight, bia_dee / nullif(physical_weight, 0) AS dee_weight,
    bia_smm / nullif(physical_height, 0) AS smm_height, bia_smm / nullif(bia_fmi, 0) AS muscle_to_fat,
    bia_tbw / nullif(physical_weight, 0) AS hydration_status, bia_icw / nullif(bia_tbw, 0) AS icw_tbw,
    COLUMNS('_n$'), COLUMNS('_mean$'), COLUMNS('_std$'), COLUMNS('_min_value$'),
    COLUMNS('_q25$'), COLUMNS('_median$'), COLUMNS('_q75$'), COLUMNS('_max_value$'), sii
FROM measures LEFT JOIN summaries USING (id)
