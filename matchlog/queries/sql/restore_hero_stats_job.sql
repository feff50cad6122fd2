SELECT * EXCLUDE (saved_at, position) FROM ${shared/snapshot_elements}
QUALIFY row_number() OVER (PARTITION BY doc_id
                           ORDER BY saved_at DESC, snapshot_id DESC, position DESC) = 1
