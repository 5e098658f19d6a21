-- Client rows packed into four sections, shown by their new values.
SELECT client_id,
       acc_id AS accountIdentifier,
       {'sex': sex, 'birthdate': fulldate, 'age': age, 'social': social,
        'name': {'firstName': first, 'middleName': middle, 'lastName': last}} AS personalDetails,
       {'phone': phone, 'email': email} AS contactDetails,
       {'address_1': address_1, 'address_2': address_2, 'city': city, 'state': state,
        'zipcode': zipcode, 'district_id': district_id} AS addressDetails
FROM bank_clients
