-- uses: tick_republish
SELECT symbol, message FROM tick_republish
