-- Distinct non-NULL steps of the history.
SELECT DISTINCT step FROM txns WHERE step IS NOT NULL
