-- Byte-identical data records landed more than once in the same stage file.
SELECT stage_file, MIN(record_no) AS first_record_no, COUNT(*) AS copies
FROM staged_records WHERE record_no > 0
GROUP BY stage_file, record HAVING COUNT(*) >= 2
