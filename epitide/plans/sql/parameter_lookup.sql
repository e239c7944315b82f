-- uses: dated_lookups
SELECT * EXCLUDE (moment) FROM dated_lookups WHERE moment = 'used'
