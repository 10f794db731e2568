-- uses: taxonomy
SELECT type_name AS view_name FROM taxonomy WHERE subtypes = ['INPUT', 'OUTPUT']
