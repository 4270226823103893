-- uses: current_series
SELECT * EXCLUDE (n_releases) FROM current_series
