-- Puts the snapshots of slots near their time in place of the snapshot table.
SELECT * FROM short_notice_slots
