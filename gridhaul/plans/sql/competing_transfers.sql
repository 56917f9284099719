-- Each transfer with its resources and the time in which it competes for them.
-- uses: transfer_timeline, transfer_links
SELECT *, start_cs + 100 AS begin_cs,
    greatest(1, least(50, ceil((end_cs - begin_cs) / 10)))::BIGINT AS slices
FROM transfer_timeline JOIN transfer_links USING (workflow, seq)
