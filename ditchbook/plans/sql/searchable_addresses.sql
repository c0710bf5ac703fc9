-- uses: short_address_cleanup
SELECT * EXCLUDE (deleted) FROM short_address_cleanup WHERE NOT deleted
