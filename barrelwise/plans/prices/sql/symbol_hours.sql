-- uses: hourly_price_grid
SELECT symbol, hour_start FROM hourly_price_grid
