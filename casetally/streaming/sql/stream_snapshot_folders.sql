SELECT * EXCLUDE (file_id, status), file_id FROM ${file_panels} WHERE status = 'accepted'
