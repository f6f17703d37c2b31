-- uses: last_arrivals
SELECT * FROM last_arrivals
