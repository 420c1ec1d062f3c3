-- uses: shipment_records
SELECT * EXCLUDE (file_name) FROM shipment_records
