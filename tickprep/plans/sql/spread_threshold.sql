WITH @clean@
SELECT symbol, ticks, p99_spread, 5 * p99_spread AS threshold FROM thresholds
