"""DuckDB SQL for the fare model, the only model with an exact result."""

from kerbside.plans.sql import MEASURED_RIDES

# The price per kilometre is estimated from the residuals of amount and distance after regressing both on duration.
FARE_MODEL = f"""
WITH {MEASURED_RIDES},
used AS (
    SELECT gross_amount::DOUBLE AS amount, minutes, kms FROM measured
    WHERE gross_amount IS NOT NULL AND kms < 20 AND minutes BETWEEN 0 AND 1440),
detours AS (SELECT *, kms - nullif(regr_slope(kms, minutes) OVER (), 'nan') * minutes AS detour FROM used),
by_distance AS (
    SELECT *, if(var_pop(detour) OVER () > 1e-12 * var_pop(kms) OVER (), regr_slope(amount, detour) OVER (), NULL) AS b
    FROM detours),
by_time AS (SELECT *, regr_slope(amount - b * kms, minutes) OVER () AS a FROM by_distance)
SELECT count(*) AS n_rides, avg(amount - a * minutes - b * kms) AS base_fee, max(a) AS per_minute, max(b) AS per_km,
    stddev_pop(amount - a * minutes - b * kms) AS rmse, 1 - rmse * rmse / nullif(var_pop(amount), 0) AS r_squared
FROM by_time"""
