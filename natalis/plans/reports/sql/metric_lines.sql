SELECT * FROM {{printed_rows}}
