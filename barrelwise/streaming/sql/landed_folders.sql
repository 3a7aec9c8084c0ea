-- uses: volume_file_records
SELECT
    ts, exact_volume AS volume, province,
    coalesce(
        strftime(ts, 'year=%Y/month=%-m/day=%-d'),
        format('year={0}/month={0}/day={0}', '__HIVE_DEFAULT_PARTITION__')
    ) AS folder
FROM volume_file_records
