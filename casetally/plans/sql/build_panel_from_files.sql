SELECT * EXCLUDE (file_id, status) FROM ${file_panels} WHERE status = 'accepted'
