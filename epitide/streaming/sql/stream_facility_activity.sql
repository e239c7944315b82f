-- uses: active_facilities
SELECT report_date, facility_id FROM active_facilities WHERE active
