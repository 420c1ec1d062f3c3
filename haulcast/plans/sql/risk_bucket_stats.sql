-- uses: bucket_report
SELECT * FROM bucket_report ORDER BY risk_bucket
