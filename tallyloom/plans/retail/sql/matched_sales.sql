-- uses: clean_sales, clean_stores
SELECT * FROM clean_sales JOIN clean_stores USING (section_id, store)
