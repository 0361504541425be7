-- Sample codes present in the undeleted code table.
SELECT group_code, common_code, common_code_name FROM common_code
WHERE is_delete = FALSE AND common_code IN ('AXA', 'SAMSUNG', 'DEALER_APP', 'CS', 'ACCUMULATE_PENDING')
ORDER BY 1, 2, 3
