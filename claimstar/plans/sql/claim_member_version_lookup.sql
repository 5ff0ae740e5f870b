-- Each claim with the member version valid on its service date, NULLs when none.
SELECT c.claim_id, c.member_id, c.service_date, dm.effective_start AS version_start, dm.effective_end AS version_end
FROM claims c
LEFT JOIN dim_member dm
    ON dm.member_id = c.member_id AND c.service_date BETWEEN dm.effective_start AND dm.effective_end
